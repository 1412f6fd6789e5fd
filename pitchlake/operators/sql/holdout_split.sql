-- Seeded per-key split of 2024 complete rows: 20% test, then 20% of the rest validation.
with r as (select * from {training_rows} where season = 2024),
u as (
  select *,
    ('0x' || substr(md5(concat_ws('|', '42', 'test', coalesce(cast(game_pk as varchar), ''),
        coalesce(cast(at_bat_index as varchar), ''), coalesce(cast(pitch_number as varchar), ''))), 1, 8))::bigint / 4294967296.0 as u_test,
    ('0x' || substr(md5(concat_ws('|', '42', 'validation', coalesce(cast(game_pk as varchar), ''),
        coalesce(cast(at_bat_index as varchar), ''), coalesce(cast(pitch_number as varchar), ''))), 1, 8))::bigint / 4294967296.0 as u_val
  from r
)
select game_pk, at_bat_index, pitch_number, season,
       case when u_test < 0.2 then 'test' when u_val < 0.2 then 'validation' else 'train' end as split
from u
