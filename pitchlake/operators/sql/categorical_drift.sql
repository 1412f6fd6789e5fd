-- Total variation distance of category shares between consecutive days; null is a category.
with counts as (
  select window_start, model_version, column_name, cat, count(*) as cnt from {_monitored_values}
  where column_name in ('p_throws', 'stand', 'pitch_type') group by all
), paired as (
  select window_start, model_version, column_name, cat, sum(c_cur) as c_cur, sum(c_prev) as c_prev from (
    select window_start, model_version, column_name, cat, cnt as c_cur, 0 as c_prev from counts
    union all
    select window_start + interval 1 day, model_version, column_name, cat, 0, cnt from counts
  ) group by all
), shares as (
  select *, sum(c_cur) over g as n_cur, sum(c_prev) over g as n_prev from paired
  window g as (partition by window_start, model_version, column_name)
)
select {'start': window_start, 'end': window_start + interval 1 day} as window, model_version, column_name,
       'CONSECUTIVE' as drift_type, 0.5 * sum(abs(c_cur / n_cur - c_prev / n_prev)) as tv_distance
from shares where n_cur > 0 and n_prev > 0 group by window_start, model_version, column_name
