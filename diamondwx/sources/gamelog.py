"""The 161 fields of a game-log record, in the order of the log, with their types."""

GAMELOG_SCHEMA = """
date string, game_number string, day_of_week string, visiting_team string, visiting_league string,
visiting_team_game_number bigint, home_team string, home_league string, home_team_game_number bigint,
visiting_score bigint, home_score bigint, game_length_outs bigint, day_night string, completion_info string,
forfeit_info string, protest_info string, park_id string, attendance bigint, game_time_minutes bigint,
visiting_line_score string, home_line_score string, visiting_at_bats bigint, visiting_hits bigint,
visiting_doubles bigint, visiting_triples bigint, visiting_home_runs bigint, visiting_rbi bigint,
visiting_sacrifice_hits bigint, visiting_sacrifice_flies bigint, visiting_hit_by_pitch bigint, visiting_walks
bigint, visiting_intentional_walks bigint, visiting_strikeouts bigint, visiting_stolen_bases bigint,
visiting_caught_stealing bigint, visiting_grounded_into_double_plays bigint,
visiting_awarded_first_on_catcher_interference bigint, visiting_left_on_base bigint, visiting_pitchers_used
bigint, visiting_individual_earned_runs bigint, visiting_team_earned_runs bigint, visiting_wild_pitches
bigint, visiting_balks bigint, visiting_putouts bigint, visiting_assists bigint, visiting_errors bigint,
visiting_passed_balls bigint, visiting_double_plays bigint, visiting_triple_plays bigint, home_at_bats bigint,
home_hits bigint, home_doubles bigint, home_triples bigint, home_home_runs bigint, home_rbi bigint,
home_sacrifice_hits bigint, home_sacrifice_flies bigint, home_hit_by_pitch bigint, home_walks bigint,
home_intentional_walks bigint, home_strikeouts bigint, home_stolen_bases bigint, home_caught_stealing bigint,
home_grounded_into_double_plays bigint, home_awarded_first_on_catcher_interference bigint, home_left_on_base
bigint, home_pitchers_used bigint, home_individual_earned_runs bigint, home_team_earned_runs bigint,
home_wild_pitches bigint, home_balks bigint, home_putouts bigint, home_assists bigint, home_errors bigint,
home_passed_balls bigint, home_double_plays bigint, home_triple_plays bigint, home_plate_umpire_id string,
home_plate_umpire_name string, first_base_umpire_id string, first_base_umpire_name string,
second_base_umpire_id string, second_base_umpire_name string, third_base_umpire_id string,
third_base_umpire_name string, left_field_umpire_id string, left_field_umpire_name string,
right_field_umpire_id string, right_field_umpire_name string, visiting_manager_id string,
visiting_manager_name string, home_manager_id string, home_manager_name string, winning_pitcher_id string,
winning_pitcher_name string, losing_pitcher_id string, losing_pitcher_name string, saving_pitcher_id string,
saving_pitcher_name string, game_winning_rbi_batter_id string, game_winning_rbi_batter_name string,
visiting_starting_pitcher_id string, visiting_starting_pitcher_name string, home_starting_pitcher_id string,
home_starting_pitcher_name string, visiting_starting_player_1_id string, visiting_starting_player_1_name
string, visiting_starting_player_1_position string, visiting_starting_player_2_id string,
visiting_starting_player_2_name string, visiting_starting_player_2_position string,
visiting_starting_player_3_id string, visiting_starting_player_3_name string,
visiting_starting_player_3_position string, visiting_starting_player_4_id string,
visiting_starting_player_4_name string, visiting_starting_player_4_position string,
visiting_starting_player_5_id string, visiting_starting_player_5_name string,
visiting_starting_player_5_position string, visiting_starting_player_6_id string,
visiting_starting_player_6_name string, visiting_starting_player_6_position string,
visiting_starting_player_7_id string, visiting_starting_player_7_name string,
visiting_starting_player_7_position string, visiting_starting_player_8_id string,
visiting_starting_player_8_name string, visiting_starting_player_8_position string,
visiting_starting_player_9_id string, visiting_starting_player_9_name string,
visiting_starting_player_9_position string, home_starting_player_1_id string, home_starting_player_1_name
string, home_starting_player_1_position string, home_starting_player_2_id string, home_starting_player_2_name
string, home_starting_player_2_position string, home_starting_player_3_id string, home_starting_player_3_name
string, home_starting_player_3_position string, home_starting_player_4_id string, home_starting_player_4_name
string, home_starting_player_4_position string, home_starting_player_5_id string, home_starting_player_5_name
string, home_starting_player_5_position string, home_starting_player_6_id string, home_starting_player_6_name
string, home_starting_player_6_position string, home_starting_player_7_id string, home_starting_player_7_name
string, home_starting_player_7_position string, home_starting_player_8_id string, home_starting_player_8_name
string, home_starting_player_8_position string, home_starting_player_9_id string, home_starting_player_9_name
string, home_starting_player_9_position string, additional_info string, acquisition_info string
"""
