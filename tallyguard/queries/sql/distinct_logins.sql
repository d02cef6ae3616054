-- Each login attempt once, with its outcome cleaned.
SELECT DISTINCT * REPLACE (lower(trim(outcome, ' ')) AS outcome) FROM login_attempts
