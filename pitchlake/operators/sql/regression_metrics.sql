-- RMSE, MAE and R squared of logged predictions per model version.
select model_version, count(*) as rows,
       sqrt(avg((predicted_run_value - actual_run_value) ^ 2)) as rmse,
       avg(abs(predicted_run_value - actual_run_value)) as mae,
       case when var_pop(actual_run_value) > 0
            then 1 - avg((predicted_run_value - actual_run_value) ^ 2) / var_pop(actual_run_value) end as r2
from prediction_log
where predicted_run_value is not null and actual_run_value is not null
group by model_version
