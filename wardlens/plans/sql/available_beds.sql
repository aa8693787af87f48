SELECT sum(bed_count - admitted_bed)::BIGINT AS "sum"
FROM (${_room_occupants})
WHERE ward = 'ICU' AND 0 < admitted_bed AND admitted_bed < bed_count
