-- Quality of each pair of model versions on the labelled pitches both scored (current prediction per pitch and version).
with cur as (
  select * from {upsert_prediction_history}
  where model_version is not null and predicted_run_value is not null and actual_run_value is not null
)
select a.model_version as version_a, b.model_version as version_b, count(*) as pitches,
       sqrt(avg((a.predicted_run_value - a.actual_run_value) ^ 2)) as rmse_a,
       sqrt(avg((b.predicted_run_value - a.actual_run_value) ^ 2)) as rmse_b,
       avg(abs(a.predicted_run_value - a.actual_run_value)) as mae_a,
       avg(abs(b.predicted_run_value - a.actual_run_value)) as mae_b,
       avg(b.predicted_run_value - a.predicted_run_value) as mean_prediction_shift
from cur a join cur b
  on a.model_version < b.model_version and a.game_pk is not distinct from b.game_pk
 and a.at_bat_index is not distinct from b.at_bat_index and a.pitch_number is not distinct from b.pitch_number
group by a.model_version, b.model_version
