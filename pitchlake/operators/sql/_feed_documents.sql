-- Bronze documents: each file path once (its earliest version), parsable bodies only.
select file_path, body from (
  select file_path, body, json_valid(body) as valid,
         row_number() over (partition by file_path order by file_modification_time) as rn
  from game_feeds
) where rn = 1 and valid
