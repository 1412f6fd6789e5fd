"""Small game-feed documents built for tests.

All teams, players, ids and texts here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone


def pitch_event(index, number, call, speed=95.0, spin=2300.0, is_pitch=True, **extra):
    ev = {
        "index": index, "pitchNumber": number, "isPitch": is_pitch, "type": "pitch" if is_pitch else "action",
        "details": {"call": {"code": "X", "description": call}, "description": call, "code": "X",
                    "type": {"code": extra.get("ptype", "FF"), "description": "Four-Seam Fastball"},
                    "isInPlay": extra.get("in_play", False), "isStrike": extra.get("strike", False),
                    "isBall": False},
        "count": {"balls": 0, "strikes": 1}, "preCount": {"balls": 0, "strikes": 0},
        "pitchData": {"startSpeed": speed, "endSpeed": speed - 8, "extension": 6.3,
                      "coordinates": {"pfxX": -4.0, "pfxZ": 9.0, "pX": 0.1, "pZ": 2.5, "vX0": 5.0, "vY0": -135.0,
                                      "vZ0": -5.0, "aX": -8.0, "aY": 28.0, "aZ": -15.0, "x0": -1.5, "z0": 5.9},
                      "breaks": {"spinRate": spin, "spinDirection": 210.0, "breakVerticalInduced": 15.0,
                                 "breakHorizontal": 6.0}},
    }
    if extra.get("drop_spin"):
        del ev["pitchData"]["breaks"]["spinRate"]
    return ev


def game_doc(game_pk, season=2024, hand="R", side="L", result="single", pitches=3, pk_as_text=False):
    events = [pitch_event(i, i + 1, "Swinging Strike" if i == 0 else "Ball") for i in range(pitches)]
    events.append({"index": pitches, "isPitch": False, "type": "action", "details": {"description": "Mound visit"}})
    return {
        "gamePk": str(game_pk) if pk_as_text else game_pk,
        "gameData": {"game": {"season": str(season)}, "datetime": {"officialDate": f"{season}-07-01"},
                     "teams": {"away": {"id": 1, "name": "Away Club"}, "home": {"id": 2, "name": "Home Club"}}},
        "liveData": {"plays": {"allPlays": [
            {"result": {"event": result.title(), "eventType": result, "description": "made-up play"},
             "about": {"atBatIndex": 0, "inning": 1},
             "matchup": {"pitcher": {"id": 500 + game_pk % 7, "fullName": "Test Pitcher"},
                         "batter": {"id": 900, "fullName": "Test Batter"},
                         "pitchHand": {"code": hand}, "batSide": {"code": side}},
             "playEvents": events},
            {"result": {"event": "Field Out", "eventType": "field_out"}, "about": {"atBatIndex": 1, "inning": 1},
             "matchup": {"pitcher": {"id": 501, "fullName": "Test Pitcher"}, "batter": {"id": 901},
                         "pitchHand": {"code": hand}, "batSide": {"code": "R"}},
             "playEvents": []},
        ]}},
    }


T0 = datetime(2024, 7, 2, 4, 0, tzinfo=timezone.utc)


def record(game_pk, body, hours=0, season=2024):
    text = body if isinstance(body, str) else json.dumps(body)
    path = f"/landing/feeds/season={season}/game_data_{game_pk}.json"
    return (path, path.rsplit("/", 1)[1], len(text.encode("utf-8")), T0 + timedelta(hours=hours), text)


RECORD_SCHEMA = "file_path string, file_name string, file_size bigint, file_modification_time timestamp, body string"
