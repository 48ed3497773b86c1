-- The current-profile table in its compact view.
SELECT external_id, dt, line_id, email, created_at, random_bucket, total_revenue, zip_code, n_campaigns, n_events
FROM (${current_profiles})
