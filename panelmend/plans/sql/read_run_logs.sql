WITH files AS (
    SELECT path, string_split(path, '/')[-1] AS name,
           try_strptime(name[21:-5], '%d_%m_%Y_%H_%M_%S') AS run_at,
           regexp_split_to_array(content, '\r?\n') AS all_lines
    FROM run_log_files
    WHERE regexp_full_match(name, 'imputed_values_\d{4}_\d\d_\d\d_\d{4}_\d\d_\d\d_\d\d\.csv')
), lines AS (
    SELECT path, run_at, name[16:19]::INT AS kpi_year, all_lines[1] AS header,
           generate_subscripts(all_lines, 1) AS line, string_split(unnest(all_lines), ',') AS a
    FROM files WHERE run_at IS NOT NULL
), records AS (
    SELECT *, lead(a, 1) OVER in_file AS b, lead(a, 2) OVER in_file AS c,
           CASE header
               WHEN ',0,1,2' THEN if(len(a) = 4, a[2:], NULL)
               WHEN ',0' THEN if(
                   [len(a), len(b), len(c)] = [2, 2, 2] AND [a[1], b[1], c[1]] = ['0', '1', '2'],
                   [a[2], b[2], c[2]], NULL)
               ELSE if(len(a) = 3, a, NULL)
           END AS record
    FROM lines WINDOW in_file AS (PARTITION BY path ORDER BY line)
)
SELECT path, (row_number() OVER (PARTITION BY path ORDER BY line) - 1)::INT AS position, run_at,
       record[1] AS doncode, kpi_year, record[2] AS kpi_code,
       if(regexp_full_match(record[3], '-?[0-9]{1,18}(\.0)?'),
          split_part(record[3], '.', 1), NULL)::BIGINT AS value
FROM records WHERE record[1] <> '' AND ends_with(record[2], '_IP')
