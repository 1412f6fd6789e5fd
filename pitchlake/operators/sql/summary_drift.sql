-- Change in count, mean and null rate against the previous day's column profile.
with p as (select * from {column_profile})
select c.window, c.model_version, c.column_name, 'CONSECUTIVE' as drift_type,
       c.count - q.count as count_delta, c.mean - q.mean as mean_delta,
       c.num_nulls / c.count - q.num_nulls / q.count as null_rate_delta
from p c join p q
  on q.window['end'] = c.window['start'] and q.model_version is not distinct from c.model_version
 and q.column_name = c.column_name
