-- Country dimension from every valid customer row.
WITH t AS (
    SELECT nullif(trim(customer_id), '') AS customer_id, nullif(trim(first_name), '') AS first_name,
           nullif(trim(last_name), '') AS last_name, nullif(trim(email), '') AS email,
           nullif(trim(phone), '') AS phone, upper(nullif(trim(gender), '')) AS gender,
           nullif(trim(date_of_birth), '') AS dob, upper(nullif(trim(customer_status), '')) AS customer_status,
           nullif(trim(city), '') AS city, upper(nullif(trim(state_code), '')) AS state_code,
           nullif(trim(state_name), '') AS state_name, upper(nullif(trim(country_code), '')) AS country_code,
           nullif(trim(country_name), '') AS country_name, nullif(trim(postal_code), '') AS postal_code,
           nullif(trim(signup_date), '') AS sud, nullif(trim(source_system), '') AS source_system, load_time
    FROM customer_feed
), cleaned AS (
    SELECT customer_id, first_name, last_name, email, phone, gender,
           CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS date_of_birth,
           customer_status, city, state_code, state_name, country_code, country_name, postal_code,
           CASE WHEN regexp_full_match(sud, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sud, '%Y-%m-%d') AS DATE) END AS signup_date,
           source_system, load_time
    FROM t
), named AS (
    SELECT country_code,
           first(country_name ORDER BY load_time DESC, country_name DESC) FILTER (WHERE country_name IS NOT NULL)
               AS country_name
    FROM cleaned WHERE customer_id IS NOT NULL AND country_code IS NOT NULL GROUP BY country_code
)
SELECT row_number() OVER (ORDER BY country_code) AS country_key, country_code, country_name FROM named
