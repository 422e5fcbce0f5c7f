"""Where data comes from and goes to: forum table readers, the raw zone and the serving table."""
