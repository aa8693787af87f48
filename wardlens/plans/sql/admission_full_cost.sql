WITH stay AS (
    SELECT
        *,
        coalesce(discharge_date, TIMESTAMP '2025-06-15') AS ended,
        greatest(ended::DATE - admit_date::DATE, 0)::INT AS nights
    FROM admission
),
priced AS (
    SELECT
        admission_id,
        nights,
        (
            SELECT coalesce(sum(nights * daily_charge::DECIMAL(22, 2)), 0) FROM room WHERE room_id = stay.room_id
        )::DECIMAL(22, 2) AS room_cost,
        (
            SELECT coalesce(sum(unit_cost), 0) FROM treatment WHERE admission_id = stay.admission_id
        )::DECIMAL(22, 2) AS treatment_cost,
        (
            SELECT coalesce(sum(test_cost), 0)
            FROM lab_result, master_list
            WHERE kind = 'lab_test'
                AND entry_id = lab_test_id
                AND patient_id = stay.patient_id
                AND sample_taken BETWEEN stay.admit_date AND stay.ended
        )::DECIMAL(22, 2) AS lab_cost
    FROM stay
)
SELECT *, (room_cost + treatment_cost + lab_cost)::DECIMAL(22, 2) AS total_cost FROM priced
