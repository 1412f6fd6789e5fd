-- Regression quality of labelled rows per UTC day and model version.
select {'start': window_start, 'end': window_start + interval 1 day} as window, model_version, count(*) as rows,
       avg((predicted_run_value - actual_run_value) ^ 2) as mse,
       sqrt(avg((predicted_run_value - actual_run_value) ^ 2)) as rmse,
       avg(abs(predicted_run_value - actual_run_value)) as mae,
       case when var_pop(actual_run_value) > 0
            then 1 - avg((predicted_run_value - actual_run_value) ^ 2) / var_pop(actual_run_value) end as r2
from {_daily_log} where predicted_run_value is not null and actual_run_value is not null
group by window_start, model_version
