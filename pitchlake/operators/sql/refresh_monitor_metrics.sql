-- The stored profile after refreshes covering the whole log: column profiles plus table-level counts.
select * from {column_profile}
union all
select "window", model_version, column_name, log_type, count, cast(null as bigint) as num_nulls,
       cast(null as bigint) as distinct_count, cast(null as double) as mean, cast(null as double) as stddev,
       cast(null as double) as min, cast(null as double) as max
from {table_profile}
