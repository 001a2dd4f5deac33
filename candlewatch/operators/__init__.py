"""``DataFrame -> DataFrame`` building blocks of the candle and alert jobs."""
