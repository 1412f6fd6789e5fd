-- Complete fastball rows: nine numeric inputs and the target neither null nor NaN, both hands present.
select game_pk, at_bat_index, pitch_number, season, pitcher_id, pitch_type, release_speed, spin_rate,
       spin_direction, pfx_x_hnorm, pfx_z, release_x_hnorm, release_z, extension, vaa, p_throws, stand,
       cast(pitch_rv as double) as pitch_rv
from release_pitches
where pitch_type in ('FF', 'SI')
  and pitch_rv is not null and not isnan(cast(pitch_rv as double))
  and release_speed is not null and not isnan(release_speed)
  and spin_rate is not null and not isnan(spin_rate)
  and spin_direction is not null and not isnan(spin_direction)
  and pfx_x_hnorm is not null and not isnan(pfx_x_hnorm)
  and pfx_z is not null and not isnan(pfx_z)
  and release_x_hnorm is not null and not isnan(release_x_hnorm)
  and release_z is not null and not isnan(release_z)
  and extension is not null and not isnan(extension)
  and vaa is not null and not isnan(vaa)
  and p_throws is not null and stand is not null
