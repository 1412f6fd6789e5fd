-- Count, nulls, distinct values and numeric moments per day, version and monitored column.
select {'start': window_start, 'end': window_start + interval 1 day} as window, model_version, column_name,
       'INPUT' as log_type, count(*) as count, cast(sum(case when is_null then 1 else 0 end) as bigint) as num_nulls,
       count(distinct num) + count(distinct cat) as distinct_count,
       avg(num) as mean, stddev_samp(num) as stddev, min(num) as min, max(num) as max
from {_monitored_values} group by window_start, model_version, column_name
