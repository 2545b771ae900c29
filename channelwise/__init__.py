"""Sales-channel adoption analytics on Spark: from ERP tables and portal exports to an action plan."""

from channelwise.model.business import BusinessModel
from channelwise.rules import Branch, Rules
from channelwise.session import build_session

__all__ = ["Branch", "BusinessModel", "Rules", "build_session"]
