SELECT ward, room_id, admitted_bed
FROM (${_room_occupants})
WHERE admitted_bed > 0
ORDER BY ward NULLS LAST, room_id
