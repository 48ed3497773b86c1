-- Recently active diners as of 2026-01-01 00:00:00 with a 380-day lookback: one row per
-- (address row, login) whose email's latest order is inside the window, with parsed coordinates.
SELECT diner_id, lat, lon, cbsa_name FROM (${active_diner_rows})
