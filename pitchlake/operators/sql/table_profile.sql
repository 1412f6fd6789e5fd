-- Logged rows per UTC day and model version.
select {'start': window_start, 'end': window_start + interval 1 day} as window, model_version,
       ':table' as column_name, 'INPUT' as log_type, count(*) as count
from {_daily_log} group by window_start, model_version
