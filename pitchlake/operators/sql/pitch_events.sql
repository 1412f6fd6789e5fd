-- The typed game, play and event fields of every pitch event (file_batch_time left out).
with games as (
  select file_path,
    try_cast(json_extract_string(body, '$.gamePk') as integer) as game_pk,
    try_cast(json_extract_string(body, '$.gameData.game.season') as integer) as season,
    try_cast(json_extract_string(body, '$.gameData.datetime.officialDate') as date) as game_date,
    try_cast(json_extract_string(body, '$.gameData.teams.away.id') as integer) as away_team_id,
    json_extract_string(body, '$.gameData.teams.away.name') as away_team_name,
    try_cast(json_extract_string(body, '$.gameData.teams.home.id') as integer) as home_team_id,
    json_extract_string(body, '$.gameData.teams.home.name') as home_team_name,
    json_extract(body, '$.liveData.plays.allPlays')::JSON[] as plays
  from {_feed_documents}
), plays as (
  select * exclude (plays), unnest(plays) as play from games
), events as (
  select * exclude (play),
    try_cast(json_extract_string(play, '$.about.atBatIndex') as integer) as at_bat_index,
    try_cast(json_extract_string(play, '$.about.inning') as integer) as inning,
    json_extract_string(play, '$.result.event') as play_event,
    json_extract_string(play, '$.result.eventType') as play_event_type,
    try_cast(json_extract_string(play, '$.matchup.pitcher.id') as integer) as pitcher_id,
    json_extract_string(play, '$.matchup.pitcher.fullName') as pitcher_name,
    json_extract_string(play, '$.matchup.pitchHand.code') as p_throws,
    try_cast(json_extract_string(play, '$.matchup.batter.id') as integer) as batter_id,
    json_extract_string(play, '$.matchup.batter.fullName') as batter_name,
    json_extract_string(play, '$.matchup.batSide.code') as stand,
    unnest(json_extract(play, '$.playEvents')::JSON[]) as ev
  from plays
)
select
  game_pk, season, game_date, away_team_id, away_team_name, home_team_id, home_team_name,
  at_bat_index, inning, play_event, play_event_type, pitcher_id, pitcher_name, p_throws, batter_id, batter_name, stand,
  try_cast(json_extract_string(ev, '$.index') as integer) as pitch_index,
  try_cast(json_extract_string(ev, '$.pitchNumber') as integer) as pitch_number,
  try_cast(json_extract_string(ev, '$.isPitch') as boolean) as is_pitch,
  json_extract_string(ev, '$.details.call.code') as call_code,
  json_extract_string(ev, '$.details.call.description') as call_description,
  json_extract_string(ev, '$.details.description') as pitch_description,
  json_extract_string(ev, '$.details.code') as pitch_code,
  json_extract_string(ev, '$.details.type.code') as pitch_type,
  json_extract_string(ev, '$.details.type.description') as pitch_type_description,
  try_cast(json_extract_string(ev, '$.details.isInPlay') as boolean) as is_in_play,
  try_cast(json_extract_string(ev, '$.details.isStrike') as boolean) as is_strike,
  try_cast(json_extract_string(ev, '$.details.isBall') as boolean) as is_ball,
  try_cast(json_extract_string(ev, '$.count.balls') as integer) as balls_count,
  try_cast(json_extract_string(ev, '$.count.strikes') as integer) as strikes_count,
  try_cast(json_extract_string(ev, '$.preCount.balls') as integer) as pre_balls_count,
  try_cast(json_extract_string(ev, '$.preCount.strikes') as integer) as pre_strikes_count,
  try_cast(json_extract_string(ev, '$.pitchData.startSpeed') as double) as release_speed,
  try_cast(json_extract_string(ev, '$.pitchData.endSpeed') as double) as end_speed,
  try_cast(json_extract_string(ev, '$.pitchData.extension') as double) as extension,
  try_cast(json_extract_string(ev, '$.pitchData.coordinates.pfxX') as double) as pfx_x,
  try_cast(json_extract_string(ev, '$.pitchData.coordinates.pfxZ') as double) as pfx_z,
  try_cast(json_extract_string(ev, '$.pitchData.coordinates.pX') as double) as plate_x,
  try_cast(json_extract_string(ev, '$.pitchData.coordinates.pZ') as double) as plate_z,
  try_cast(json_extract_string(ev, '$.pitchData.coordinates.vX0') as double) as vx0,
  try_cast(json_extract_string(ev, '$.pitchData.coordinates.vY0') as double) as vy0,
  try_cast(json_extract_string(ev, '$.pitchData.coordinates.vZ0') as double) as vz0,
  try_cast(json_extract_string(ev, '$.pitchData.coordinates.aX') as double) as ax,
  try_cast(json_extract_string(ev, '$.pitchData.coordinates.aY') as double) as ay,
  try_cast(json_extract_string(ev, '$.pitchData.coordinates.aZ') as double) as az,
  try_cast(json_extract_string(ev, '$.pitchData.coordinates.x0') as double) as release_x,
  try_cast(json_extract_string(ev, '$.pitchData.coordinates.z0') as double) as release_z,
  try_cast(json_extract_string(ev, '$.pitchData.breaks.spinRate') as double) as spin_rate,
  try_cast(json_extract_string(ev, '$.pitchData.breaks.spinDirection') as double) as spin_direction,
  try_cast(json_extract_string(ev, '$.pitchData.breaks.breakVerticalInduced') as double) as induced_vertical_break,
  try_cast(json_extract_string(ev, '$.pitchData.breaks.breakHorizontal') as double) as horizontal_break,
  file_path
from events
where try_cast(json_extract_string(ev, '$.isPitch') as boolean) = true
