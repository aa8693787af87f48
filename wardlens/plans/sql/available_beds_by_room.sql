SELECT room_id, bed_count, admitted_bed, if(bed_count > admitted_bed, bed_count - admitted_bed, 0) AS bed_available
FROM (${_room_occupants})
WHERE ward = 'ICU'
