-- File versions that are not valid JSON, or whose top-level gamePk is not an integer or digit string.
with checked as (
  select file_path, file_modification_time, file_size, json_valid(body) as valid,
         case when json_valid(body) then json_type(body, '$.gamePk') end as pk_type,
         case when json_valid(body) then json_extract_string(body, '$.gamePk') end as pk_text
  from game_feeds
)
select file_path, file_modification_time, file_size,
       case when not valid then 'unparsable' else 'no_game_pk' end as reason
from checked
where not valid
   or not coalesce(pk_type in ('BIGINT', 'UBIGINT')
                   or (pk_type = 'VARCHAR' and regexp_full_match(pk_text, '[0-9]+')), false)
