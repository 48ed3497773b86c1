-- Normalised emails (lower case, blanks trimmed) held by at least two login accounts.
SELECT lower(trim(email, E' \t\n\r')) AS email_norm, count(DISTINCT login_user_id) AS n_logins,
       count(DISTINCT email) AS n_spellings
FROM login_user WHERE email IS NOT NULL
GROUP BY lower(trim(email, E' \t\n\r')) HAVING count(DISTINCT login_user_id) >= 2
