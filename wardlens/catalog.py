"""Registry of queries that can be run by name. Each takes a SparkSession and a source and returns a DataFrame."""

from wardlens.jobs import feed, history, load, merge_patients, suite, summary
from wardlens.models import demand, no_shows, segments, stays
from wardlens.plans import (
    accounts,
    appointments,
    beds,
    billing_audit,
    departments,
    doctors,
    estimates,
    flow,
    identity,
    labs,
    patients,
    prescriptions,
    readmissions,
    revenue,
    treatments,
)
from wardlens.quality import constraints, profile, records
from wardlens.streaming import alerts, registrations, upserts, visits

REPORTS = (
    accounts.largest_bills,
    accounts.top_average_invoice,
    accounts.latest_invoice,
    accounts.billing_year_over_year,
    accounts.patient_balances,
    accounts.outstanding_balances,
    accounts.receivables_aging,
    appointments.future_appointments,
    appointments.upcoming_appointment_per_patient,
    appointments.appointment_time_slots,
    appointments.appointment_gaps,
    appointments.average_appointment_gap,
    beds.current_inpatients,
    beds.inpatients_with_room,
    beds.bed_occupancy,
    beds.total_occupancy,
    beds.available_beds_by_room,
    beds.available_beds,
    beds.room_last_discharge,
    beds.daily_ward_census,
    beds.overlapping_stays,
    billing_audit.unbilled_patients,
    billing_audit.unbilled_discharges,
    billing_audit.invoice_reconciliation,
    departments.length_of_stay_by_department,
    departments.department_daily_pivot,
    departments.department_monthly_scorecard,
    doctors.top_doctors,
    doctors.top_doctors_recent,
    doctors.doctor_rank_in_department,
    doctors.doctor_cancellation_ratio,
    doctors.doctor_satisfaction_rank,
    doctors.doctor_no_show_rate,
    doctors.inactive_doctors,
    doctors.underused_doctors,
    doctors.doctor_recent_appointments,
    estimates.approx_distinct_patients,
    estimates.approx_rolling_active_patients,
    estimates.approx_wait_percentiles,
    flow.department_patient_flow,
    flow.doctor_referral_rank,
    flow.patient_retention,
    identity.duplicate_patients,
    identity.near_duplicate_patients,
    identity.patient_identity_clusters,
    labs.frequent_lab_tests,
    labs.patient_lab_results,
    labs.latest_lab_result,
    labs.results_for_test,
    labs.latest_result_for_test,
    labs.lab_turnaround,
    patients.patients_by_age_group,
    patients.frequent_visitors,
    patients.monthly_encounters,
    patients.monthly_new_patients,
    patients.distinct_doctors_seen,
    patients.all_patient_risk,
    patients.admitted_patient_risk,
    patients.patient_timeline,
    prescriptions.top_medications,
    prescriptions.average_prescriptions,
    prescriptions.active_prescriptions,
    prescriptions.medication_episodes,
    prescriptions.medication_adherence,
    prescriptions.concurrent_medications,
    readmissions.readmissions,
    readmissions.readmissions_including_open,
    readmissions.readmission_chains,
    readmissions.readmission_rates,
    revenue.monthly_revenue,
    revenue.trailing_revenue,
    revenue.average_line_price,
    revenue.top_line_values,
    revenue.invoice_summary,
    revenue.invoice_line_breakdown,
    treatments.common_treatments,
    treatments.average_admission_cost,
    treatments.costliest_admissions,
    treatments.costliest_admission_per_patient,
    treatments.complex_admissions,
    treatments.admission_full_cost,
    treatments.treatment_bundles,
)

CHECKS = (
    constraints.check_primary_keys,
    constraints.check_foreign_keys,
    constraints.check_column_limits,
    profile.scan_table,
    profile.profile_tables,
    records.check_plausibility,
    records.double_entries,
)

BATCH_JOBS = (
    feed.conform_change_feed,
    feed.merge_appointment_changes,
    feed.merge_change_feed,
    history.build_row_history,
    load.load_tables,
    merge_patients.merge_duplicate_patients,
    suite.run_report_suite,
    summary.patient_summary,
)

MODELS = (
    demand.forecast_department_demand,
    no_shows.predict_no_shows,
    segments.patient_segments,
    stays.predict_length_of_stay,
    stays.predict_readmissions,
)

STREAMING_JOBS = (
    alerts.stream_abnormal_lab_alerts,
    alerts.stream_readmission_alerts,
    registrations.stream_patient_identity,
    upserts.stream_invoice_upserts,
    upserts.stream_bed_occupancy,
    visits.stream_department_daily_appointments,
    visits.stream_care_episodes,
)

QUERIES = {
    query.__name__: query
    for query in (*REPORTS, *CHECKS, *BATCH_JOBS, *MODELS, *STREAMING_JOBS)
}
