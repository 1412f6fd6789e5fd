-- The five nearest mean fastballs of the same type, in standard deviations of each input.
with thrown as (
  select * from release_pitches where pitch_type in ('FF', 'SI')
    and isfinite(release_speed) and isfinite(spin_rate) and isfinite(pfx_x_hnorm) and isfinite(pfx_z) and isfinite(extension)
), profiles as (
  select pitcher_id, pitch_type, avg(release_speed) as release_speed, avg(spin_rate) as spin_rate, avg(pfx_x_hnorm) as pfx_x_hnorm, avg(pfx_z) as pfx_z, avg(extension) as extension
  from thrown group by pitcher_id, pitch_type having count(*) >= 250
), spread as (
  select pitch_type, stddev_samp(release_speed) as release_speed, stddev_samp(spin_rate) as spin_rate, stddev_samp(pfx_x_hnorm) as pfx_x_hnorm, stddev_samp(pfx_z) as pfx_z, stddev_samp(extension) as extension
  from thrown group by pitch_type
), pairs as (
  select a.pitcher_id, a.pitch_type, b.pitcher_id as similar_pitcher_id, sqrt(
    coalesce(((a.release_speed - b.release_speed) / nullif(s.release_speed, 0)) ** 2, 0) + coalesce(((a.spin_rate - b.spin_rate) / nullif(s.spin_rate, 0)) ** 2, 0) + coalesce(((a.pfx_x_hnorm - b.pfx_x_hnorm) / nullif(s.pfx_x_hnorm, 0)) ** 2, 0) + coalesce(((a.pfx_z - b.pfx_z) / nullif(s.pfx_z, 0)) ** 2, 0) + coalesce(((a.extension - b.extension) / nullif(s.extension, 0)) ** 2, 0)) as distance
  from profiles a join profiles b on a.pitch_type = b.pitch_type and a.pitcher_id <> b.pitcher_id
  join spread s on s.pitch_type = a.pitch_type
), ranked as (
  select *, row_number() over (partition by pitcher_id, pitch_type order by distance, similar_pitcher_id) as rank from pairs
)
select pitcher_id, pitch_type, cast(rank as integer) as rank, similar_pitcher_id, distance from ranked where rank <= 5
