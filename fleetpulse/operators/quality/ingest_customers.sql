-- Curated customers with the app version trimmed of white space and one leading v, in DuckDB SQL.
SELECT customer_id,
    nullif(regexp_replace(regexp_replace(app_version, '^\s+|\s+$', '', 'g'), '^[vV]', ''), '') AS app_version,
    phone_model, customer_signed_up_at_local_time, num_days_between_signup_and_first_ride,
    has_completed_in_app_safety_quiz
FROM customers
