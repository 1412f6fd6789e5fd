-- One current version per game: latest landing time, ties to the smaller path.
with valid as (
  select try_cast(json_extract_string(body, '$.gamePk') as bigint) as game_pk, file_path, file_modification_time,
         json_type(body, '$.gamePk') as pk_type, json_extract_string(body, '$.gamePk') as pk_text
  from game_feeds where json_valid(body)
), kept as (
  select * from valid
  where pk_type in ('BIGINT', 'UBIGINT') or (pk_type = 'VARCHAR' and regexp_full_match(pk_text, '[0-9]+'))
), ranked as (
  select *, row_number() over (partition by game_pk order by file_modification_time desc, file_path asc) as rn,
         count(*) over (partition by game_pk) as versions
  from kept
)
select r.game_pk, r.file_path, r.file_modification_time, r.versions,
       (select count(distinct k.file_path) from kept k where k.game_pk = r.game_pk) as paths
from ranked r where rn = 1
