"""diamondwx: weather-and-ballgame analytics as Spark DataFrame jobs.

Game logs, daily weather archives, forecasts and observations for many ballparks
are cleaned, enriched and summarised with DataFrame operations only.  The central
question is how games went in weather like a forecast; everything else (baselines,
reports, loads) feeds or explains that answer.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
