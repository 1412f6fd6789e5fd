-- Fastballs per season and type with rounded means.
select season, pitch_type, count(*) as pitches, round(avg(cast(pitch_rv as double)), 5) as avg_pitch_rv,
       round(avg(release_speed), 2) as avg_release_speed, round(avg(spin_rate), 0) as avg_spin_rate
from release_pitches where pitch_type in ('FF', 'SI') group by season, pitch_type order by season, pitch_type
