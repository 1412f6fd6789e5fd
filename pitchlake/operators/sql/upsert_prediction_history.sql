-- One current prediction per pitch and model version: latest scoring, then the largest prediction.
select * exclude (rn) from (
  select *, row_number() over (partition by game_pk, at_bat_index, pitch_number, model_version
                               order by scored_at desc nulls last, predicted_run_value desc nulls last) as rn
  from prediction_log
) where rn = 1
