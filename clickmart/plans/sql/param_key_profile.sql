-- Profile of every parameter key (DuckDB).
WITH e AS (SELECT row_number() OVER () AS rid, event_params FROM web_events),
     p AS (SELECT rid, unnest(event_params) AS p FROM e),
     per AS (SELECT rid, p.key AS k, count(*) AS n, count(p.value.string_value) AS s, count(p.value.int_value) AS i,
                    count(p.value.float_value) AS f, count(p.value.double_value) AS d,
                    count(*) FILTER (WHERE p.value.string_value IS NULL AND p.value.int_value IS NULL
                                     AND p.value.float_value IS NULL AND p.value.double_value IS NULL) AS em
             FROM p GROUP BY rid, p.key)
SELECT k AS param_key, count(*) AS events, sum(n)::BIGINT AS entries, count(*) FILTER (WHERE n >= 2) AS repeated_in_event,
       sum(s)::BIGINT AS string_values, sum(i)::BIGINT AS int_values, sum(f)::BIGINT AS float_values, sum(d)::BIGINT AS double_values,
       sum(em)::BIGINT AS empty_values,
       (SELECT count(DISTINCT p.value.string_value) FROM p WHERE p.key IS NOT DISTINCT FROM per.k) AS distinct_string_values
FROM per GROUP BY k
