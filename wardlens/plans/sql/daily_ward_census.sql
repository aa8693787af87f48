WITH night AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-06-15', INTERVAL 1 DAY)) AS midnight
    FROM (SELECT ward, coalesce(sum(bed_count), 0)::BIGINT AS beds FROM room GROUP BY ward)
),
stay AS (
    SELECT ward, admit_date, coalesce(discharge_date, 'infinity') AS discharge_date
    FROM admission, room
    WHERE admission.room_id = room.room_id
)
SELECT
    night.ward,
    midnight::DATE AS census_date,
    count(admit_date) AS occupied_beds,
    beds,
    if(beds > 0, count(admit_date) / beds, NULL) AS occupancy_rate
FROM night
LEFT JOIN stay ON stay.ward IS NOT DISTINCT FROM night.ward AND admit_date <= midnight AND midnight < discharge_date
GROUP BY night.ward, midnight, beds
