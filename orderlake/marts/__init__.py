"""Reporting tables on the star schema. All facts are included, and money is summed to the cent."""
