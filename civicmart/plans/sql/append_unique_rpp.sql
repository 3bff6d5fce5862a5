FROM rpp_history
