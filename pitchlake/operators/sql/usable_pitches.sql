-- Pitch events with the tracking measurements and R/L hands modelling needs.
select game_pk, at_bat_index, pitch_number, file_path, pitch_type, p_throws, stand,
       release_speed, spin_rate, pfx_x, pfx_z, extension
from {pitch_events}
where pitch_type is not null and release_speed is not null and spin_rate is not null
  and pfx_x is not null and pfx_z is not null and extension is not null
  and p_throws in ('R', 'L') and stand in ('R', 'L')
