-- Outcome texts, whiff flag and rule-based run value of every pitch event.
with t as (
  select game_pk, at_bat_index, pitch_number, file_path, is_in_play, is_strike,
         lower(coalesce(call_description, pitch_description, '')) as call_text,
         lower(coalesce(play_event_type, play_event, '')) as play_text
  from {pitch_events}
)
select game_pk, at_bat_index, pitch_number, file_path, call_text, play_text,
  cast(case when call_text like '%swinging strike%' then 1 else 0 end as integer) as is_whiff,
  cast(case
    when play_text like '%home_run%' or play_text like '%home run%' then 0.140
    when play_text like '%triple%' then 0.100
    when play_text like '%double%' then 0.075
    when play_text like '%single%' then 0.050
    when call_text like '%hit by pitch%' then 0.045
    when call_text like '%ball%' then 0.025
    when call_text like '%foul%' then -0.005
    when call_text like '%called strike%' then -0.025
    when call_text like '%swinging strike%' then -0.040
    when is_in_play then 0.015
    when is_strike then -0.018
    else 0.000 end as decimal(3, 3)) as pitch_rv
from t
