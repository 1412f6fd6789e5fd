-- One row per play event of every bronze document.
with plays as (
  select file_path, body, unnest(json_extract(body, '$.liveData.plays.allPlays')::JSON[]) as play
  from {_feed_documents}
), events as (
  select file_path, body, play, unnest(json_extract(play, '$.playEvents')::JSON[]) as ev from plays
)
select try_cast(json_extract_string(body, '$.gamePk') as integer) as game_pk,
       try_cast(json_extract_string(play, '$.about.atBatIndex') as integer) as at_bat_index,
       try_cast(json_extract_string(ev, '$.index') as integer) as event_index,
       try_cast(json_extract_string(ev, '$.isPitch') as boolean) as is_pitch,
       json_extract_string(ev, '$.type') as event_type,
       file_path
from events
