"""The cleaning rules and the stage that applies them."""
