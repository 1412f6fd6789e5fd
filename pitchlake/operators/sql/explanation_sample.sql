-- A seeded sample of at most 2000 held-out 2024 rows, ordered by a per-key hash.
with test as (
  select t.game_pk, t.at_bat_index, t.pitch_number, t.season, t.release_speed, t.spin_rate, t.spin_direction,
         t.pfx_x_hnorm, t.pfx_z, t.release_x_hnorm, t.release_z, t.extension, t.vaa, t.p_throws, t.stand, t.pitch_rv
  from {training_rows} t
  where t.season = 2024
    and ('0x' || substr(md5(concat_ws('|', '42', 'test', cast(t.game_pk as varchar), cast(t.at_bat_index as varchar),
          cast(t.pitch_number as varchar))), 1, 8))::bigint / 4294967296.0 < 0.2
)
select * from test
order by ('0x' || substr(md5(concat_ws('|', '42', 'sample', cast(game_pk as varchar), cast(at_bat_index as varchar),
          cast(pitch_number as varchar))), 1, 8))::bigint / 4294967296.0,
         game_pk, at_bat_index, pitch_number, season, release_speed, spin_rate, spin_direction, pfx_x_hnorm, pfx_z,
         release_x_hnorm, release_z, extension, vaa, p_throws, stand, pitch_rv
limit 2000
