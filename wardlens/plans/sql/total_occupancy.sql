SELECT count(DISTINCT room_id) AS occupied_rooms, count(*) AS occupied_beds
FROM admission
WHERE status = 'Admitted' AND room_id IN (SELECT room_id FROM room)
