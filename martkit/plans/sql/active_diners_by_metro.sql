-- Active-diner rows and distinct diners per metro.
SELECT cbsa_name, count(*) AS n_rows, count(DISTINCT diner_id) AS n_diners
FROM (${active_diner_rows}) GROUP BY cbsa_name
