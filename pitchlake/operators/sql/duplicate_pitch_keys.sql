-- Pitch keys carried by more than one silver row.
select game_pk, at_bat_index, pitch_number, count(*) as rows, count(distinct file_path) as paths
from {silver_pitches} group by game_pk, at_bat_index, pitch_number having count(*) > 1
