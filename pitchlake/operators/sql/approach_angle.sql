-- Vertical approach angle at the front of the plate, null outside the guard.
select game_pk, at_bat_index, pitch_number, file_path, vy0, ay, vz0, az,
  case when vy0 is not null and ay is not null and vz0 is not null and az is not null and ay <> 0
            and vy0 * vy0 - 2.0 * ay * 48.583333 > 0
       then degrees(-atan((vz0 + az * ((-sqrt(vy0 * vy0 - 2.0 * ay * 48.583333) - vy0) / ay))
                          / (-sqrt(vy0 * vy0 - 2.0 * ay * 48.583333)))) end as vaa
from {pitch_events}
