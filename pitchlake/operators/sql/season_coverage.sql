-- Pitches and exact distinct pitchers per season.
select season, count(*) as pitches, count(distinct pitcher_id) as pitchers
from release_pitches group by season order by season
