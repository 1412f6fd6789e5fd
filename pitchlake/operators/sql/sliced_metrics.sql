-- Daily quality overall (null slice) and per pitch type.
with labelled as (select * from {_daily_log} where predicted_run_value is not null and actual_run_value is not null),
sliced as (
  select window_start, model_version, cast(null as varchar) as slice_key, cast(null as varchar) as slice_value,
         predicted_run_value as p, actual_run_value as a from labelled
  union all
  select window_start, model_version, 'pitch_type', pitch_type, predicted_run_value, actual_run_value from labelled
)
select {'start': window_start, 'end': window_start + interval 1 day} as window, model_version, slice_key, slice_value,
       count(*) as rows, avg((p - a) ^ 2) as mse, sqrt(avg((p - a) ^ 2)) as rmse, avg(abs(p - a)) as mae,
       case when var_pop(a) > 0 then 1 - avg((p - a) ^ 2) / var_pop(a) end as r2
from sliced group by window_start, model_version, slice_key, slice_value
