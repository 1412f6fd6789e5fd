-- 2024 rows train, 2025 rows test (both seasons hold complete rows in the stored export).
select game_pk, at_bat_index, pitch_number, season,
       case when season = 2024 then 'train' else 'test' end as split,
       'season_2024_train_2025_test' as strategy
from {training_rows} where season in (2024, 2025)
