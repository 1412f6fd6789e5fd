-- Pitches found on one side only, or whose rounded label sets differ, between the export and feed silver.
with rel as (
  select distinct cast(game_pk as bigint) as game_pk, at_bat_index, pitch_number, round(cast(pitch_rv as double), 3) as rv
  from release_pitches where pitch_type in ('FF', 'SI') and game_pk is not null and at_bat_index is not null and pitch_number is not null
), feed as (
  select distinct cast(game_pk as bigint) as game_pk, at_bat_index, pitch_number, round(cast(pitch_rv as double), 3) as rv
  from {silver_pitches} where pitch_type in ('FF', 'SI') and game_pk is not null and at_bat_index is not null and pitch_number is not null
), j as (
  select coalesce(r.game_pk, f.game_pk) as game_pk, coalesce(r.at_bat_index, f.at_bat_index) as at_bat_index,
         coalesce(r.pitch_number, f.pitch_number) as pitch_number, r.rv as r_rv, f.rv as f_rv
  from rel r full outer join feed f
    on r.game_pk = f.game_pk and r.at_bat_index = f.at_bat_index and r.pitch_number = f.pitch_number and r.rv = f.rv
), per as (
  select game_pk, at_bat_index, pitch_number, count(r_rv) > 0 as has_r, count(f_rv) > 0 as has_f,
         bool_or(r_rv is null or f_rv is null) as unmatched, min(r_rv) as release_rv, min(f_rv) as feed_rv
  from j group by 1, 2, 3
)
select game_pk, at_bat_index, pitch_number,
       case when not has_f then 'release_only' when not has_r then 'feed_only' else 'label_mismatch' end as status,
       release_rv, feed_rv
from per where not has_f or not has_r or unmatched
