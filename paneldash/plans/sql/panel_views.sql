-- Shared definitions: delivered lines as text, parsed and classified, the
-- panel (latest registered delivery per entity key), leaves and report rows.
feed_text AS (
  SELECT DISTINCT file_name, CAST(line_no AS INTEGER) AS line_no,
    CASE WHEN country_name IS NULL OR regexp_full_match(country_name, '[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') OR country_name = 'NA' THEN NULL ELSE country_name END AS entity_name,
    CASE WHEN country_code IS NULL OR regexp_full_match(country_code, '[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') OR country_code = 'NA' THEN NULL ELSE country_code END AS entity_code,
    CASE WHEN region IS NULL OR regexp_full_match(region, '[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') OR region = 'NA' THEN NULL ELSE region END AS region,
    CASE WHEN income_group IS NULL OR regexp_full_match(income_group, '[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') OR income_group = 'NA' THEN NULL ELSE income_group END AS segment,
    CASE WHEN year IS NULL OR regexp_full_match(year, '[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') OR year = 'NA' THEN NULL ELSE year END AS year_text,
    CASE WHEN value IS NULL OR regexp_full_match(value, '[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') OR value = 'NA' THEN NULL ELSE value END AS value_text
  FROM gdp_feed
),
feed_trimmed AS (
  SELECT *, regexp_replace(year_text, '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS year_trim,
    regexp_replace(replace(value_text, ',', ''), '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS value_trim
  FROM feed_text
),
feed_numbers AS (
  SELECT *,
    CASE WHEN regexp_full_match(year_trim, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(year_trim AS DOUBLE))
         THEN TRY_CAST(year_trim AS DOUBLE) END AS year_num,
    CASE WHEN regexp_full_match(value_trim, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(value_trim AS DOUBLE))
         THEN TRY_CAST(value_trim AS DOUBLE) END AS value
  FROM feed_trimmed
),
feed_outcome AS (
  SELECT file_name, line_no, entity_name, entity_code, region, segment, year_text, value_text,
    period, value,
    CASE WHEN period IS NULL THEN 'bad_year'
         WHEN value IS NULL THEN 'bad_value'
         WHEN value <= 0 THEN 'not_positive'
         WHEN period < 1986 OR period > 2019 THEN 'out_of_range' END AS reason
  FROM (SELECT *, CASE WHEN year_num = floor(year_num) AND year_num BETWEEN -2147483648 AND 2147483647
                       THEN CAST(year_num AS INTEGER) END AS period
        FROM feed_numbers)
),
clean AS (
  SELECT file_name, line_no, entity_name, entity_code, region, segment, period, value
  FROM feed_outcome WHERE reason IS NULL
),
manifest AS (SELECT DISTINCT file_name, received_at, sender, declared_rows FROM feed_files),
registered AS (SELECT c.*, m.received_at FROM clean c JOIN manifest m USING (file_name)),
panel AS (
  SELECT entity_code, entity_name, period, region, segment, value, file_name, line_no, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY entity_code, entity_name, period
                                     ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
        FROM registered)
  WHERE rn = 1
),
excluded AS (SELECT DISTINCT code FROM code_lists WHERE list_name = 'excluded'),
leaves AS (SELECT * FROM panel WHERE entity_code IS NULL OR entity_code NOT IN (SELECT code FROM excluded)),
world AS (
  SELECT entity_name, period, value FROM panel
  WHERE entity_code IN (SELECT code FROM code_lists WHERE list_name = 'total')
),
kpi AS (SELECT entity_name, period, value, '$' || format('{:,.2f}', round_even(value / 1e12, 2)) || ' T' AS label FROM world),
segtot AS (
  SELECT period, segment, CAST(sum(CAST(value AS DECIMAL(38,6))) AS DOUBLE) AS value,
    count(*) AS entities
  FROM leaves WHERE segment IS NOT NULL GROUP BY period, segment
),
detail AS (
  SELECT period, entity_name, entity_code, region, segment, value, '$' || replace(format('{:,.0f}', round_even(value, 0)), ',', ' ') AS value_label
  FROM leaves WHERE segment IS NOT NULL
),
detail_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY value DESC,
      entity_name ASC NULLS LAST, entity_code ASC NULLS LAST) AS INTEGER) AS position
  FROM detail
),
geo AS (
  SELECT period, entity_code, entity_name, segment, value, log10(value) AS log_value,
    '$' || format('{:,.2f}', round_even(value / 1e9, 2)) || ' B' AS value_label
  FROM leaves WHERE entity_code IS NOT NULL AND segment IS NOT NULL
),
top10 AS (
  SELECT period, position, entity_name, entity_code, value, '$' || format('{:,.2f}', round_even(value / 1e12, 2)) || ' T' AS label
  FROM detail_ranked WHERE position <= 10
),
growth AS (
  SELECT entity_code, entity_name, period, value, prev_period, prev_value,
    (value - prev_value) / prev_value AS growth_rate,
    CASE WHEN (value - prev_value) / prev_value >= 0 THEN 'Positive' ELSE 'Negative' END AS trend,
    format('{:,.1f}', CASE WHEN round_even((value - prev_value) / prev_value * 100, 1) = 0 THEN 0.0
      ELSE round_even((value - prev_value) / prev_value * 100, 1) END) || '%' AS rate_label
  FROM (SELECT *, lag(period) OVER w AS prev_period, lag(value) OVER w AS prev_value
        FROM leaves WINDOW w AS (PARTITION BY entity_code, entity_name ORDER BY period))
  WHERE prev_period IS NOT NULL
),
egrowth AS (
  SELECT entity_name, start_value, end_value, growth_pct,
    CASE WHEN growth_pct >= 0 THEN 'Positive' WHEN growth_pct < 0 THEN 'Negative' END AS trend,
    CASE WHEN growth_pct IS NULL THEN 'N/A'
         WHEN round_even(growth_pct, 1) = 0 THEN '0 %'
         WHEN round_even(growth_pct, 1) = trunc(round_even(growth_pct, 1))
           THEN CAST(CAST(round_even(growth_pct, 1) AS BIGINT) AS VARCHAR) || ' %'
         ELSE format('{:.1f}', round_even(growth_pct, 1)) || ' %' END AS label
  FROM (SELECT *, (end_value - start_value) / start_value * 100 AS growth_pct
        FROM (SELECT entity_name,
                CASE WHEN count(*) FILTER (WHERE period = 1986) = 1
                     THEN max(value) FILTER (WHERE period = 1986) END AS start_value,
                CASE WHEN count(*) FILTER (WHERE period = 2019) = 1
                     THEN max(value) FILTER (WHERE period = 2019) END AS end_value
              FROM panel WHERE entity_name IS NOT NULL GROUP BY entity_name))
),
regional AS (
  SELECT entity_name, regexp_replace(regexp_replace(regexp_replace(entity_name, '[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]?\(IDA & IBRD countries\)', '', 'g'), '[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]?\(all income levels\)', '', 'g'), '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS region_label, period, value FROM panel
  WHERE entity_code IN (SELECT code FROM code_lists WHERE list_name = 'regional')
    AND entity_name IS NOT NULL
),
req AS (
  SELECT request_id, selected_year, selected_country,
    coalesce(list_distinct(selected_groups), []) AS groups,
    CASE WHEN search_text IS NULL OR regexp_full_match(search_text, '[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN []
         ELSE list_distinct(string_split_regex(lower(regexp_replace(search_text, '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) END AS words,
    coalesce(page, 1) AS page
  FROM dashboard_requests
),
req_rows AS (
  SELECT req.request_id, req.words, req.page, d.*
  FROM req JOIN detail d ON d.period = req.selected_year AND list_contains(req.groups, d.segment)
),
req_matched AS (
  SELECT * FROM req_rows
  WHERE len(words) = 0 OR list_bool_and(list_transform(words, lambda w: strpos(lower(concat_ws(' ',
        entity_name, region, segment, CAST(period AS VARCHAR), value_label)), w) > 0))
)
