WITH deciding AS (FROM (${_deciding_changes}) WHERE target_table = 'admission'),
stay AS (
    SELECT room_id, status FROM admission WHERE admission_id NOT IN (SELECT key FROM deciding)
    UNION ALL
    SELECT try_cast(cells[6] AS BIGINT), cells[8] FROM deciding WHERE op <> 'D'
)
SELECT
    room_id,
    ward,
    bed_count,
    (SELECT count(*) FROM stay WHERE room_id = room.room_id AND status = 'Admitted') AS admitted_bed
FROM room
