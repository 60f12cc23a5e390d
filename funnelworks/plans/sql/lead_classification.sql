SELECT token, day, bucket FROM ${judged_leads}
