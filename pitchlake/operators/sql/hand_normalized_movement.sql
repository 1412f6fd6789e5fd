-- Horizontal movement and release side mirrored for left-handers ('L' exactly).
select game_pk, at_bat_index, pitch_number, file_path, p_throws, pfx_x,
       case when p_throws = 'L' then -pfx_x else pfx_x end as pfx_x_hnorm, release_x,
       case when p_throws = 'L' then -release_x else release_x end as release_x_hnorm
from {pitch_events}
