-- Four-seamers and sinkers, pitch type compared exactly.
select * from release_pitches where pitch_type in ('FF', 'SI')
