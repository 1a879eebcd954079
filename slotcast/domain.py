"""Domain constants shared by all jobs: keys, slots, day types and default months."""

from datetime import date

DAY_KEY = ["work_date", "post_id"]
SLOT_KEY = ["work_date", "post_id", "periods"]
VOLUME_KEY = ["work_date", "post_id", "biz_type", "periods"]

# Slot 1 starts at 00:00 and slot 48 at 23:30.
SLOTS_PER_DAY = 48
SLOT_MINUTES = 30
SLOTS = range(1, SLOTS_PER_DAY + 1)

# Day types in the order of their codes 0 to 4: workday, weekend, holiday,
# weekday rescheduled as a day off, weekend day rescheduled as a workday.
DAY_TYPES = ["WN", "SN", "NH", "SS", "WS"]
NORMAL_WORKDAY = "WN"
NORMAL_WEEKEND = "SN"
HOLIDAY = "NH"
WORKING_DAY_TYPES = ["WN", "WS"]

# Posts with the fixed codes 0 and 1.
NAMED_POSTS = ["A", "B"]

# Random seed for the train/validation split.
SEED = 20210504

# The default forecast month, and the last month with actual volume for evaluation.
FORECAST_MONTH = date(2020, 12, 1)
HOLDOUT_MONTH = date(2020, 11, 1)
