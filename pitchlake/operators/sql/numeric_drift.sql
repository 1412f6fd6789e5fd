-- Two-sample Kolmogorov-Smirnov statistic between consecutive days per version and numeric column.
with v as (
  select window_start, model_version, column_name, num from {_monitored_values}
  where num is not null and not isnan(num) and column_name not in ('p_throws', 'stand', 'pitch_type')
), counts as (
  select window_start, model_version, column_name, num, count(*) as cnt from v group by all
), paired as (
  select window_start, model_version, column_name, num, sum(c_cur) as c_cur, sum(c_prev) as c_prev from (
    select window_start, model_version, column_name, num, cnt as c_cur, 0 as c_prev from counts
    union all
    select window_start + interval 1 day, model_version, column_name, num, 0, cnt from counts
  ) group by all
), cdf as (
  select window_start, model_version, column_name,
    sum(c_cur) over w / sum(c_cur) over g as f_cur, sum(c_prev) over w / sum(c_prev) over g as f_prev,
    sum(c_cur) over g as n_cur, sum(c_prev) over g as n_prev
  from paired
  window g as (partition by window_start, model_version, column_name),
         w as (partition by window_start, model_version, column_name order by num rows between unbounded preceding and current row)
)
select {'start': window_start, 'end': window_start + interval 1 day} as window, model_version, column_name,
       'CONSECUTIVE' as drift_type, max(abs(f_cur - f_prev)) as ks_statistic
from cdf where n_cur > 0 and n_prev > 0 group by window_start, model_version, column_name
