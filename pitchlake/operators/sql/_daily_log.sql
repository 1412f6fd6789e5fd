-- Logged predictions with a scoring time, tagged with the UTC day they fall on.
select *, make_timestamp(epoch_us(scored_at) - (epoch_us(scored_at) % 86400000000)) as window_start
from prediction_log where scored_at is not null
