-- Every save once, with its text, number and moment.
SELECT DISTINCT *,
       nullif(trim(value, ' '), '') AS text,
       CASE WHEN regexp_full_match(text, '[Tt][Rr][Uu][Ee]') THEN 1
            WHEN regexp_full_match(text, '[Ff][Aa][Ll][Ss][Ee]') THEN 0
            WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND abs(try_cast(text AS DOUBLE)) < 1e15 THEN try_cast(text AS DOUBLE)
       END AS number,
       CASE WHEN regexp_full_match(
                text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?)?')
            THEN try_cast(text AS TIMESTAMP)
       END AS moment
FROM kpi_values
