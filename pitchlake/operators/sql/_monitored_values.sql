-- One row per (log row, monitored column): numeric or categorical value and a null flag.
  select window_start, model_version, pitch_type as slice_value, 'release_speed' as column_name, cast(release_speed as double) as num, cast(null as varchar) as cat, release_speed is null as is_null from {_daily_log}
union all
  select window_start, model_version, pitch_type as slice_value, 'spin_rate' as column_name, cast(spin_rate as double) as num, cast(null as varchar) as cat, spin_rate is null as is_null from {_daily_log}
union all
  select window_start, model_version, pitch_type as slice_value, 'spin_direction' as column_name, cast(spin_direction as double) as num, cast(null as varchar) as cat, spin_direction is null as is_null from {_daily_log}
union all
  select window_start, model_version, pitch_type as slice_value, 'pfx_x_hnorm' as column_name, cast(pfx_x_hnorm as double) as num, cast(null as varchar) as cat, pfx_x_hnorm is null as is_null from {_daily_log}
union all
  select window_start, model_version, pitch_type as slice_value, 'pfx_z' as column_name, cast(pfx_z as double) as num, cast(null as varchar) as cat, pfx_z is null as is_null from {_daily_log}
union all
  select window_start, model_version, pitch_type as slice_value, 'release_x_hnorm' as column_name, cast(release_x_hnorm as double) as num, cast(null as varchar) as cat, release_x_hnorm is null as is_null from {_daily_log}
union all
  select window_start, model_version, pitch_type as slice_value, 'release_z' as column_name, cast(release_z as double) as num, cast(null as varchar) as cat, release_z is null as is_null from {_daily_log}
union all
  select window_start, model_version, pitch_type as slice_value, 'extension' as column_name, cast(extension as double) as num, cast(null as varchar) as cat, extension is null as is_null from {_daily_log}
union all
  select window_start, model_version, pitch_type as slice_value, 'vaa' as column_name, cast(vaa as double) as num, cast(null as varchar) as cat, vaa is null as is_null from {_daily_log}
union all
  select window_start, model_version, pitch_type as slice_value, 'predicted_run_value' as column_name, cast(predicted_run_value as double) as num, cast(null as varchar) as cat, predicted_run_value is null as is_null from {_daily_log}
union all
  select window_start, model_version, pitch_type as slice_value, 'actual_run_value' as column_name, cast(actual_run_value as double) as num, cast(null as varchar) as cat, actual_run_value is null as is_null from {_daily_log}
union all
  select window_start, model_version, pitch_type as slice_value, 'p_throws' as column_name, cast(null as double) as num, cast(p_throws as varchar) as cat, p_throws is null as is_null from {_daily_log}
union all
  select window_start, model_version, pitch_type as slice_value, 'stand' as column_name, cast(null as double) as num, cast(stand as varchar) as cat, stand is null as is_null from {_daily_log}
union all
  select window_start, model_version, pitch_type as slice_value, 'pitch_type' as column_name, cast(null as double) as num, cast(pitch_type as varchar) as cat, pitch_type is null as is_null from {_daily_log}
