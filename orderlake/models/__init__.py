"""Models trained on the star schema. Predictive models hold out the latest period for testing."""
