FROM (VALUES
    ('ld', 'completed'), ('el', 'eligible'), ('ac', 'accounts'), ('tr', 'trials'),
    ('bk', 'booked'), ('md', 'meeting_done'), ('rx', 'prescribed')
) pairs(measure, stage)
