-- Whole-table rows per day and version beside the change from the previous day.
with t as (select window_start, model_version, count(*) as row_count from {_daily_log} group by all)
select c.window_start, c.model_version, c.row_count, c.row_count - p.row_count as count_delta
from t c left join t p on p.window_start + interval 1 day = c.window_start
                      and p.model_version is not distinct from c.model_version
order by c.window_start, c.model_version
