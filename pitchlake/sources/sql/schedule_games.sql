-- Scheduled game entries per season in document order, numbered from 1.
with docs as (
  select season, fetched_at, fetch_id, json_extract(body, '$.dates')::JSON[] as dates
  from schedule_docs where json_valid(body)
), dated as (
  select season, fetched_at, fetch_id, unnest(dates) as date_doc, generate_subscripts(dates, 1) as date_pos
  from docs
), games as (
  select season, fetched_at, fetch_id, date_pos,
         json_extract(date_doc, '$.games')::JSON[] as games
  from dated
), entries as (
  select season, fetched_at, fetch_id, date_pos, unnest(games) as game, generate_subscripts(games, 1) as game_pos
  from games
), keyed as (
  select season, fetched_at, fetch_id, date_pos, game_pos,
         try_cast(json_extract_string(game, '$.gamePk') as bigint) as game_pk
  from entries
)
select cast(season as integer) as season,
       cast(row_number() over (partition by season order by fetched_at, fetch_id, date_pos, game_pos) as integer) as entry_order,
       game_pk
from keyed where game_pk is not null and game_pk <> 0
