WITH sel AS (SELECT CAST(range AS INTEGER) AS selected_period FROM range(1986, 2020)),
shown AS (
  SELECT selected_period, y AS period FROM sel, (SELECT unnest([1990, 2000, 2008, 2009, 2010, 2019]) AS y)
  UNION
  SELECT selected_period, selected_period FROM sel)
SELECT s.selected_period, k.entity_name, k.period, k.value, k.period = s.selected_period AS is_selected, k.label
FROM shown s JOIN kpi k ON k.period = s.period
