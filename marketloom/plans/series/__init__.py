"""Jobs that diagnose and forecast each weekly sales series independently."""
