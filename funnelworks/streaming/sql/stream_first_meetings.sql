SELECT day, bk, md FROM ${daily_milestones} WHERE bk > 0 OR md > 0
