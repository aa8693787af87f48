SELECT
    *,
    (SELECT count(*) FROM admission WHERE room_id = room.room_id AND status = 'Admitted') AS admitted_bed
FROM room
