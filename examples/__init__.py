"""Example config file, rule file and provider to use as templates."""
